SELECT school_name, country
FROM school_countries
