SELECT src_ord, raw.score AS raw_score, score
FROM {{cleaned}}
