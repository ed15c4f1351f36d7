WITH runs AS (
    SELECT *, snapshot_no - row_number() OVER (
        PARTITION BY camis, dba, boro, building, street, zipcode, phone, cuisine_description, latitude, longitude
        ORDER BY load_date) AS run
    FROM {{restaurants}} JOIN {{calendar}} USING (load_date)
), versions AS (
    SELECT * EXCLUDE (load_date, src_ord, snapshot_no, next_date),
           min(load_date) AS valid_from, arg_max_null(next_date, load_date) AS valid_to
    FROM runs
    GROUP BY ALL
)
SELECT camis, valid_from, valid_to, (row_number() OVER (PARTITION BY camis ORDER BY valid_from))::INT AS version_no,
       * EXCLUDE (camis, valid_from, valid_to, run)
FROM versions
