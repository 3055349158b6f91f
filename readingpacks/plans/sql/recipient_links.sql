-- uses: build_crosswalk
SELECT DISTINCT target_id, postcode FROM build_crosswalk WHERE postcode IS NOT NULL
