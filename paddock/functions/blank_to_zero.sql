-- Each distinct status; blank (Unicode white space included) becomes '0.0'.
SELECT DISTINCT Status AS status,
       CASE WHEN regexp_full_match(Status, '[\t\n\x0B\f\r\x{85}\p{Z}]*') THEN '0.0'
            ELSE Status END AS filled
FROM session_results
