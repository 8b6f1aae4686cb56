-- uses: campaign_residuals
WITH span AS (
    SELECT min(std_resid) AS low, (max(std_resid) - low) / 15 AS width FROM campaign_residuals HAVING count(*) > 0
), bins AS (
    SELECT low, width, unnest(range(1, 16))::INTEGER AS bin_no FROM span
)
SELECT
    bin_no, low + (bin_no - 1) * width AS lower_edge, low + bin_no * width AS upper_edge,
    (SELECT count(*) FROM campaign_residuals
        WHERE (bin_no = 1 OR std_resid > low + (bin_no - 1) * width)
            AND (bin_no = 15 OR std_resid <= low + bin_no * width)) AS n_facts
FROM bins
