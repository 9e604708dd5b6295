SELECT day, a, b, a - b AS margin FROM smoothed_series WHERE series = 'National'
