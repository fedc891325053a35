SELECT country_code, country_name, capital FROM countries
