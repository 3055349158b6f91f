-- uses: district_ranks
SELECT * FROM district_ranks
