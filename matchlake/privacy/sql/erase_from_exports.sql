WITH records AS (
    SELECT 'profile_sheet' AS source, seq, true AS readable FROM profile_sheet
    UNION ALL BY NAME SELECT 'hobby_xml' AS source, seq, readable FROM (${read_hobby_xml})
    UNION ALL BY NAME SELECT 'activity_docs' AS source, seq, readable, friend_count, like_count, message_count
    FROM (${read_activity_docs})
), found AS (
    SELECT source, seq, bool_or(role = 'owner') AS owned, sum(mentions) FILTER (role = 'friend') AS friends,
        sum(mentions) FILTER (role = 'liked') AS liked, sum(mentions) FILTER (role = 'receiver') AS receivers
    FROM (${erasure_residue_scan}) GROUP BY source, seq
)
SELECT source, seq,
    CASE WHEN NOT readable THEN 'withheld' WHEN owned THEN 'removed' WHEN NOT owned THEN 'trimmed' ELSE 'kept' END
        AS action,
    if(action IN ('kept', 'trimmed'), friend_count - coalesce(friends, 0), NULL)::INT AS friend_count,
    if(action IN ('kept', 'trimmed'), like_count - coalesce(liked, 0), NULL)::INT AS like_count,
    if(action IN ('kept', 'trimmed'), message_count - coalesce(receivers, 0), NULL)::INT AS message_count
FROM records LEFT JOIN found USING (source, seq)
