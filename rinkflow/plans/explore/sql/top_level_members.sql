-- Each top-level key of each usable response, with its value and the value's type.
-- uses: usable_responses
SELECT feed, member.key AS json_key, member.value, member.type
FROM usable_responses, json_each(doc) AS member
