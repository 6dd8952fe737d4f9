WITH fitted AS (
    SELECT song_id, listeners, playcount,
           pow(10, (SELECT slope FROM {{loglog_fit}}) * x + (SELECT intercept FROM {{loglog_fit}}))
               AS fitted_playcount
    FROM {{scatter_points}}
)
SELECT *, playcount / fitted_playcount AS ratio FROM fitted
