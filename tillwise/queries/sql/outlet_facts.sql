-- uses: build_campaign_fact
SELECT *, nullif(lower(trim(outlet_name, $space)), '') AS shop_name FROM build_campaign_fact
