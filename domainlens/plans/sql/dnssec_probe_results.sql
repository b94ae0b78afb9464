-- One DNSSEC result per domain.
SELECT * FROM probe_results
