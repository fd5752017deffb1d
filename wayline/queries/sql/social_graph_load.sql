SELECT src, dst, count(*) AS weight FROM {delivered_links} GROUP BY ALL
