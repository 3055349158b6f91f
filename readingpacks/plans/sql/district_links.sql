-- uses: build_crosswalk
SELECT DISTINCT dept, district, postcode FROM build_crosswalk WHERE postcode IS NOT NULL
