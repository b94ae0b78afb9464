SELECT domain, has_primary, has_secondary, p_code, s_code,
    CASE WHEN p_code IS NULL AND s_code IS NULL THEN 'both_missing'
         WHEN s_code IS NULL THEN 'primary_only'
         WHEN p_code IS NULL THEN 'secondary_only'
         WHEN p_code = s_code THEN 'agree' ELSE 'disagree' END AS outcome
FROM whois_by_domain
