SELECT extid, CAST(count(*) AS BIGINT) AS roster_rows FROM participants
WHERE extid NOT IN (SELECT extid FROM member_rows WHERE extid IS NOT NULL)
GROUP BY extid
