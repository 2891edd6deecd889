-- resolve_identities: reference result in DuckDB SQL over the tables registered as views.
WITH names AS (SELECT DISTINCT username FROM auth_events WHERE event_type LIKE 'login\_%' ESCAPE '\' AND username IS NOT NULL),
c AS (SELECT username, id, first_name AS f, last_name AS l, status FROM (
        SELECT *, row_number() OVER (PARTITION BY username ORDER BY id) AS rn FROM customer_accounts WHERE username IS NOT NULL)
      WHERE rn = 1),
e AS (SELECT username, id, first_name AS f, last_name AS l, role FROM (
        SELECT *, row_number() OVER (PARTITION BY username ORDER BY id) AS rn FROM employees WHERE username IS NOT NULL)
      WHERE rn = 1),
u AS (SELECT username, id, name AS f, NULL AS l, role FROM (
        SELECT *, row_number() OVER (PARTITION BY username ORDER BY id) AS rn FROM users WHERE username IS NOT NULL)
      WHERE rn = 1),
j AS (
  SELECT n.username,
    CASE WHEN c.id IS NOT NULL THEN 'customer' WHEN u.id IS NOT NULL THEN 'user' WHEN e.id IS NOT NULL THEN 'employee' END AS source,
    COALESCE(c.id, u.id, e.id) AS account_id,
    CASE WHEN c.id IS NOT NULL THEN COALESCE(c.status NOT IN ('Pending', 'Inactive'), true) WHEN u.id IS NOT NULL OR e.id IS NOT NULL THEN true END AS eligible,
    regexp_replace(concat_ws(' ', NULLIF(CASE WHEN c.id IS NOT NULL THEN c.f WHEN u.id IS NOT NULL THEN u.f ELSE e.f END, ''), NULLIF(CASE WHEN c.id IS NOT NULL THEN c.l WHEN u.id IS NOT NULL THEN u.l ELSE e.l END, '')), '^\s+|\s+$', '', 'g') AS dn,
    CASE WHEN c.id IS NOT NULL THEN 'customer' WHEN u.id IS NOT NULL THEN COALESCE(u.role, '') WHEN e.id IS NOT NULL THEN COALESCE(e.role, '') END AS role
  FROM names n LEFT JOIN c ON n.username = c.username LEFT JOIN u ON n.username = u.username LEFT JOIN e ON n.username = e.username
)
SELECT username, source, account_id, eligible,
  CASE WHEN source IS NULL THEN NULL WHEN dn = '' THEN username ELSE dn END AS display_name,
  CASE WHEN source IS NULL THEN NULL
       WHEN lower(role) = 'customer' THEN 'Customer' WHEN lower(role) = 'cashier' THEN 'Cashier'
       WHEN lower(role) = 'encoder' THEN 'Encoder' WHEN lower(role) = 'admin' THEN 'Administrator'
       WHEN lower(role) IN ('finance_officer', 'finance officer') THEN 'Finance Officer'
       WHEN role = '' THEN 'User'
       ELSE array_to_string(list_transform(string_split(role, '_'), lambda w: upper(w[1]) || lower(w[2:])), ' ') END AS role_label
FROM j
