SELECT domain, date, rank FROM api_ranks
