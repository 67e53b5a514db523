-- One message per profile whose watched seller's rank changed on its last two dates.
WITH m AS (
  SELECT product, obs_date, seller, SUM(CAST(price * 100 AS BIGINT)) AS s, COUNT(*) AS n
  FROM (SELECT DISTINCT obs_id, product, obs_date, seller, price FROM price_history
        WHERE price IS NOT NULL AND seller IS NOT NULL)
  GROUP BY product, obs_date, seller
), r AS (
  SELECT p.profile_id, o.product, o.obs_date,
         CAST(1 + COUNT(*) FILTER (WHERE x.s * o.n < o.s * x.n) AS INTEGER) AS our_rank
  FROM alert_profiles p JOIN m o ON o.seller = p.own_seller
  JOIN m x ON x.product = o.product AND x.obs_date = o.obs_date
  GROUP BY p.profile_id, o.product, o.obs_date
), l AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY profile_id, product ORDER BY obs_date DESC) AS rn FROM r
), changes AS (
  SELECT c.profile_id, c.product, p.obs_date AS prev_date, p.our_rank AS prev_rank,
         c.obs_date AS curr_date, c.our_rank AS curr_rank
  FROM l c JOIN l p ON p.profile_id = c.profile_id AND p.product = c.product AND c.rn = 1 AND p.rn = 2
  WHERE p.our_rank <> c.our_rank
), msg AS (
  SELECT profile_id, 'Rank change detected:' || chr(10) || chr(10) || coalesce(string_agg(line, chr(10) ORDER BY product) || chr(10), '') || chr(10) || 'Automated notification (Task 4).' AS body FROM (SELECT profile_id, product, '- ' || product || ': ' || prev_rank || ' (on ' || strftime(prev_date, '%Y-%m-%d') || ') -> ' || curr_rank || ' (on ' || strftime(curr_date, '%Y-%m-%d') || ')' AS line FROM changes) GROUP BY profile_id
)
SELECT a.profile_id, a.sender, list_filter(list_transform(string_split(a.recipients, ','), lambda x: regexp_replace(x, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), lambda x: x <> '') AS recipients, 'Rank Change Alert' AS subject, msg.body
FROM msg JOIN alert_profiles a USING (profile_id)
