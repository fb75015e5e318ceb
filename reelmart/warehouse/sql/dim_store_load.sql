SELECT row_number() OVER (ORDER BY stores.store_id) AS store_key, stores.store_id,
       address, district, city, country, first_name || ' ' || last_name AS manager_name
FROM stores
JOIN addresses USING (address_id)
JOIN staff ON staff_id = manager_staff_id
