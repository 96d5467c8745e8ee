SELECT request_id, ip, continent_name, country_name, subdivision_1_name, city_name, lookup_status FROM located
