SELECT $weather_columns, count(*) OVER (PARTITION BY $place, epoch) AS copies
FROM $identified
QUALIFY row_number() OVER (
    PARTITION BY $place, epoch ORDER BY location_localtime_epoch DESC NULLS LAST, $greatest_row_first
) = 1
