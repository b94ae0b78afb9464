SELECT domain, tld, tld_type, country FROM resolved_rows
