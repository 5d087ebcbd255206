SELECT DISTINCT draft_id, age_group FROM fee_drafts
WHERE NOT coalesce(regexp_full_match(replace(age_group, ' ', ''), '[0-9]+-[0-9]+')
    OR (contains(age_group, '+') AND NOT contains(age_group, '-') AND regexp_matches(age_group, '[0-9]')), false)
