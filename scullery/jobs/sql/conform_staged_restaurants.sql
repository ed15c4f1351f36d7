SELECT * REPLACE (TRY_CAST(latitude::VARCHAR AS DECIMAL(9, 6)) AS latitude,
                  TRY_CAST(longitude::VARCHAR AS DECIMAL(9, 6)) AS longitude)
FROM staged_restaurants
