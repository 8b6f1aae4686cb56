-- uses: paired_redemptions
SELECT
    coalesce(strftime(month_start, '%Y-%m'), 'undated') AS month_key,
    count(*) FILTER ((trans_date >= '2025-10-01' OR redeemed_at >= '2025-12-01') IS NOT TRUE) AS n_facts_before,
    count(*) AS n_facts,
    sum(amount) AS total_amount,
    n_facts > n_facts_before AS rewritten
FROM paired_redemptions
GROUP BY month_key
