-- uses: paired_redemptions
SELECT * EXCLUDE (trans_date) FROM paired_redemptions
