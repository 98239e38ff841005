SELECT extid, CAST(count(*) AS BIGINT) AS listings FROM member_rows
WHERE extid IS NOT NULL AND extid NOT IN (SELECT extid FROM participants WHERE extid IS NOT NULL)
GROUP BY extid
