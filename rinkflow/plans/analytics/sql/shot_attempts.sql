-- The shot attempts outside shootouts, with their clock as seconds where it is readable.
-- uses: timed_plays
FROM timed_plays WHERE is_attempt
