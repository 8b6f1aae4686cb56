-- uses: build_campaign_fact
SELECT
    campaign_source, month_start, count(*) AS n_facts,
    sum(amount) AS total_amount, avg(amount) AS avg_amount, count(DISTINCT receipt_no) AS txn_count
FROM build_campaign_fact
WHERE month_start IS NOT NULL
GROUP BY ALL
