-- The same loads without the responses of the two spoiled days.
-- given spoiled: VALUES (DATE '2026-03-07'), (DATE '2026-03-22')
-- given raw_schedules: FROM raw_schedules WHERE fetched_at::DATE NOT IN (FROM spoiled)
-- given raw_rosters: FROM raw_rosters WHERE fetched_at::DATE NOT IN (FROM spoiled)
-- given raw_plays: FROM raw_plays WHERE fetched_at::DATE NOT IN (FROM spoiled)
-- given raw_shifts: FROM raw_shifts WHERE fetched_at::DATE NOT IN (FROM spoiled)
-- uses: two_season_rows
FROM two_season_rows
