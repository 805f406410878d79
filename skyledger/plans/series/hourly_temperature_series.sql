WITH observed AS (
    SELECT $place, epoch, max(current_temp_c) AS temp_c FROM $identified WHERE isfinite(current_temp_c) GROUP BY ALL
), steps AS (
    SELECT *, lead(epoch) OVER in_order AS next_epoch, lead(temp_c) OVER in_order AS next_c
    FROM observed WINDOW in_order AS (PARTITION BY $place ORDER BY epoch)
), bridged AS (
    SELECT *, unnest(range(floor(epoch / 3600)::BIGINT * 3600 + 3600, next_epoch, 3600)) AS hour_epoch
    FROM steps WHERE next_epoch - epoch <= 10800
)
SELECT $place, epoch AS hour_epoch, temp_c, false AS interpolated FROM observed WHERE epoch % 3600 = 0
UNION ALL
SELECT $place, hour_epoch, temp_c + (next_c - temp_c) * (hour_epoch - epoch) / (next_epoch - epoch), true FROM bridged
