${area_city_ad_counts}
