-- uses: build_campaign_fact
SELECT * FROM build_campaign_fact
