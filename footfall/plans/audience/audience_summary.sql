-- The segments with their shares, their labels and the daily message.
SELECT *,
       both_services / nullif(all_users, 0) AS both_services_share,
       only_feed / nullif(all_users, 0) AS only_feed_share,
       only_messages / nullif(all_users, 0) AS only_messages_share,
       printf('%.0f%%', 100 * both_services_share) AS both_services_label,
       printf('%.0f%%', 100 * only_feed_share) AS only_feed_label,
       printf('%.1f%%', 100 * only_messages_share) AS only_messages_label,
       format('{:t }', all_users) AS all_users_label,
       strftime(max_date, '%d.%m.%Y') AS date_label,
       concat(
           'Audience', ' through ' || date_label, chr(10),
           'All users: ', all_users_label, chr(10),
           'Feed and messenger: ', format('{:t }', both_services), ' (' || both_services_label || ')', chr(10),
           'Feed alone: ', format('{:t }', only_feed), ' (' || only_feed_label || ')', chr(10),
           'Messenger alone: ', format('{:t }', only_messages), ' (' || only_messages_label || ')'
       ) AS summary_text
FROM {{audience_overlap}}
