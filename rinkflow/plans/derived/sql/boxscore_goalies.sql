-- uses: boxscore_lines
WITH goalies AS (
    SELECT *, [
        IF(text SIMILAR TO '[0-9]{1,9}/[0-9]{1,9}', string_split(text, '/'), NULL)::BIGINT[]
        FOR text IN [
            line->>'evenStrengthShotsAgainst',
            line->>'powerPlayShotsAgainst',
            line->>'shorthandedShotsAgainst']] AS pairs
    FROM boxscore_lines
    WHERE is_goalie
)
SELECT game_id, player_id, side,
    (line->>'starter')::BOOLEAN AS starter,
    line->>'decision' AS decision,
    CASE WHEN (line->>'toi') SIMILAR TO '[0-9]{1,3}:[0-5][0-9]'
        THEN (line->>'toi')[:-4]::BIGINT * 60 + (line->>'toi')[-2:]::BIGINT END AS toi_seconds,
    (line->>'shotsAgainst')::BIGINT AS shots_against,
    (line->>'saves')::BIGINT AS saves,
    (line->>'goalsAgainst')::BIGINT AS goals_against,
    (line->>'savePctg')::DOUBLE AS save_pctg,
    pairs[1][1] AS ev_saves, pairs[1][2] AS ev_shots,
    pairs[2][1] AS pp_saves, pairs[2][2] AS pp_shots,
    pairs[3][1] AS sh_saves, pairs[3][2] AS sh_shots
FROM goalies
