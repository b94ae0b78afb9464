SELECT * FROM domain_category_rows
