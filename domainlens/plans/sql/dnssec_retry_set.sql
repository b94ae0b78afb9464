SELECT min(rank) AS rank, domain FROM dns_probes
WHERE pass_no = 1
  AND NOT contains(coalesce(stdout, ''), 'fully validated')
  AND NOT contains(coalesce(stdout, ''), 'unsigned answer')
  AND NOT contains(coalesce(stdout, ''), 'SERVFAIL')
  AND NOT contains(coalesce(stdout, ''), 'resolution failed')
GROUP BY domain
