-- Each distinct race time as exported duration text; null gives ''.
WITH t AS (SELECT DISTINCT Time AS ms FROM session_results)
SELECT ms,
       CASE WHEN ms IS NULL THEN '' ELSE
         (CASE WHEN ms >= 3600000 THEN CAST(ms // 3600000 AS VARCHAR) || ':' ELSE '' END)
         || lpad(CAST((ms // 60000) % 60 AS VARCHAR), 2, '0') || ':'
         || lpad(CAST((ms // 1000) % 60 AS VARCHAR), 2, '0')
         || CASE WHEN ms % 1000 <> 0
                 THEN '.' || lpad(CAST((ms % 1000) * 1000 AS VARCHAR), 6, '0') ELSE '' END
       END AS text
FROM t
