WITH f AS (
    SELECT a.affiliate_id, a.marker,
           u.id IS NULL AS no_user,
           a.created_at IS NULL AS no_created,
           coalesce(CAST(a.created_at AS DATE) < DATE '2000-01-01'
                    OR CAST(a.created_at AS DATE) > DATE '2020-11-30', false) AS created_out_of_range,
           a.internal IS NULL OR a.internal NOT IN (0, 1) AS internal_unknown,
           u.id IS NOT NULL AND u.parent_id IS NOT NULL AND pu.id IS NULL AS parent_missing,
           u.id IS NOT NULL AND u.parent_id IS NOT NULL AND u.parent_id = u.id AS parent_self,
           u.id IS NOT NULL AND u.parent_id IS NOT NULL AND pu.id IS NOT NULL
               AND pa.affiliate_id IS NULL AS parent_not_affiliate,
           u.id IS NOT NULL AND u.parent_id IS NOT NULL AND coalesce(pa.internal = 1, false) AS parent_internal
    FROM affiliate_infos a
    LEFT JOIN users u ON u.id = a.affiliate_id
    LEFT JOIN users pu ON pu.id = u.parent_id
    LEFT JOIN affiliate_infos pa ON pa.affiliate_id = u.parent_id
)
SELECT * FROM f
WHERE no_user OR no_created OR created_out_of_range OR internal_unknown OR parent_missing
   OR parent_self OR parent_not_affiliate OR parent_internal
