SELECT src_ord, latitude, longitude, council_district, community_board, census_tract, bin, bbl, nta FROM {{cleaned}}
