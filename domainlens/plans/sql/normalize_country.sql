SELECT DISTINCT country_raw, country_code FROM coded_lookups WHERE country_raw IS NOT NULL
