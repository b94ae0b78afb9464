SELECT tld, tld_type, tld_class, rank, domain FROM typed_list
