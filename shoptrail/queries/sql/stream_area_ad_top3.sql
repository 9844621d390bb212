${area_ad_top3}
