SELECT *, epoch_us(timestamp) // 3600000000 AS slot FROM hourly_features WHERE epoch_us(timestamp) % 3600000000 = 0
