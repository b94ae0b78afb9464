SELECT * FROM census_master_rows
