${click_trend}
