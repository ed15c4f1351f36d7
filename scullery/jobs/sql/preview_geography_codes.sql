SELECT src_ord, raw.council_district AS raw_council_district, raw.community_board AS raw_community_board,
       raw.census_tract AS raw_census_tract, raw.bin AS raw_bin, raw.bbl AS raw_bbl, raw.nta AS raw_nta,
       council_district, community_board, census_tract, bin, bbl, nta
FROM {{cleaned}}
