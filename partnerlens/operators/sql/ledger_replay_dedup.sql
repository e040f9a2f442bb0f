SELECT DISTINCT id, internal_id, marker, referral_marker, campaign_id, type, action_type,
       action_state, booked_at, action_profit, affiliate_commission, rate_usd
FROM actions
