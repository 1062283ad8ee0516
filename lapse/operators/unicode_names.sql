-- Names with non-ASCII letters, punycode labels or control characters.
SELECT id, name, 'non_ascii' AS kind FROM domains WHERE regexp_matches(name, '[^\x00-\x7F]')
UNION ALL
SELECT id, name, 'punycode' FROM domains
WHERE starts_with(lower(name), 'xn--') OR contains(lower(name), '.xn--')
UNION ALL
SELECT id, name, 'control' FROM domains WHERE regexp_matches(name, '[\x00-\x1F\x7F]')
