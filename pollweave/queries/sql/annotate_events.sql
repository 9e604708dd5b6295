SELECT geography, day, a_smooth, b_smooth, label FROM trend_summary LEFT JOIN calendar_events ON event_date = day
