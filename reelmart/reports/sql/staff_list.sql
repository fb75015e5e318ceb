SELECT staff_id AS id, first_name || ' ' || last_name AS name, address,
       postal_code AS zip_code, phone, city, country, store_id AS sid
FROM staff JOIN addresses USING (address_id)
