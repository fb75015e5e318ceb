SELECT customer_id AS id, first_name || ' ' || last_name AS name, address,
       postal_code AS zip_code, phone, city, country, if(active, 'active', '') AS notes,
       store_id AS sid
FROM customers JOIN addresses USING (address_id)
