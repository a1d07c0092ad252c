"""SQL statements of what the named jobs return, for checking them with DuckDB.

Each statement reads the raw tables (``booking_rows``, ``export_files``,
``price_book``, ``price_edits``) and states a job's result from the rules
alone, independently of the Spark code.  Tests run both and compare.
"""

# Landed rows with provenance, the current version of each booking, and its
# parsed departure, amount and ticket lines.
_BASE = r"""
landed AS (
    SELECT r.*, f.file_name AS source_file, f.cut_at, f.landed_at
    FROM booking_rows r JOIN export_files f ON r.export_id = f.export_id
),
versioned AS (
    SELECT *,
        row_number() OVER (PARTITION BY booking_id ORDER BY cut_at DESC, export_id DESC, line_no DESC) AS newest,
        count(*) OVER (PARTITION BY booking_id) AS versions
    FROM landed
),
cur AS (SELECT * EXCLUDE (newest) FROM versioned WHERE newest = 1),
dep AS (
    SELECT booking_id,
        regexp_extract(replace(regexp_replace(start_date, '([0-9])(st|nd|rd|th)', '\1', 'g'), ',', ''),
            '^([A-Za-z]+) ([A-Za-z]+) ([0-9]{1,2}) ([0-9]{4}) ([0-9]{1,2}):([0-9]{2}) ([AaPp][Mm])$',
            ['wd', 'mo', 'd', 'y', 'h', 'mi', 'ap']) AS m
    FROM cur
),
dep2 AS (
    SELECT booking_id, m,
        list_position(['january','february','march','april','may','june','july','august','september',
                       'october','november','december'], lower(m.mo)) AS month_no,
        lower(m.wd) IN ('monday','tuesday','wednesday','thursday','friday','saturday','sunday') AND m.y <> '' AS shaped,
        TRY_CAST(m.h AS INTEGER) AS hr
    FROM dep
),
departure AS (
    SELECT booking_id,
        CASE WHEN shaped AND month_no IS NOT NULL AND hr BETWEEN 1 AND 12 THEN
            TRY(make_timestamp(CAST(m.y AS BIGINT), month_no, CAST(m.d AS BIGINT),
                (hr % 12) + CASE WHEN upper(m.ap) = 'PM' THEN 12 ELSE 0 END, CAST(m.mi AS BIGINT), 0.0))
        END AS start_ts,
        CASE WHEN shaped AND month_no IS NOT NULL AND hr BETWEEN 0 AND 23 THEN
            TRY(make_timestamp(CAST(m.y AS BIGINT), month_no, CAST(m.d AS BIGINT), hr, CAST(m.mi AS BIGINT), 0.0))
        END AS start_ts_24h
    FROM dep2
),
pay AS (
    SELECT booking_id,
        coalesce(replace(replace(product_price, '&pound;', ''), '£', ''), '') AS paid_text,
        regexp_replace(coalesce(replace(replace(product_price, '&pound;', ''), '£', ''), ''), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS paid_trim
    FROM cur
),
payment AS (
    SELECT booking_id, paid_text,
        CASE WHEN regexp_full_match(paid_trim, '[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(paid_trim AS DECIMAL(12,2)) END AS paid
    FROM pay
),
raw_lines AS (
    SELECT booking_id, price_categories,
        string_split_regex(regexp_replace(price_categories, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS parts
    FROM cur WHERE price_categories IS NOT NULL AND price_categories <> ''
),
line_text AS (
    SELECT booking_id, unnest(parts) AS line, unnest(generate_series(1, len(parts))) AS line_no FROM raw_lines
),
line_tokens AS (
    SELECT booking_id, line_no, line,
        strpos(line, ':') > 0 AS has_colon,
        split_part(line, ':', 1) AS ticket_type,
        string_split_regex(regexp_replace(substr(line, strpos(line, ':') + 1), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '[ \t\n\r\f\v]+') AS toks
    FROM line_text
),
line_parts AS (
    SELECT booking_id, line_no, has_colon, ticket_type, toks[1] AS q, toks[2] AS p,
        regexp_replace(regexp_replace(toks[2], '^\((.*)\)$', '\1'), '^(£|&pound;)', '') AS pp
    FROM line_tokens
),
parsed_lines AS (
    SELECT booking_id, line_no, ticket_type,
        CASE WHEN regexp_full_match(q, '[0-9]+') THEN TRY_CAST(q AS INTEGER) END AS qty,
        CASE WHEN p IS NULL THEN CAST(0 AS DECIMAL(12,2))
             WHEN regexp_full_match(pp, '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(pp AS DECIMAL(12,2)) END AS line_price,
        has_colon
    FROM line_parts
),
checked_lines AS (
    SELECT *, coalesce(has_colon AND qty IS NOT NULL AND line_price IS NOT NULL, false) AS ok FROM parsed_lines
),
booking_lines AS (
    SELECT booking_id, bool_and(ok) AS all_ok,
        list({'ticket_type': ticket_type, 'qty': qty, 'line_price': line_price} ORDER BY line_no) AS tickets
    FROM checked_lines GROUP BY booking_id
),
typed_all AS (
    SELECT c.booking_id, coalesce(c.order_id, '') AS order_id, coalesce(c.product_title, '') AS product,
        d.start_ts, CAST(d.start_ts AS DATE) AS day, d.start_ts_24h,
        coalesce(c.customer_first_name, '') AS first_name, coalesce(c.customer_last_name, '') AS last_name,
        coalesce(c.quantity, '') AS quantity, p.paid_text, p.paid,
        coalesce(c.price_categories, '') AS categories_text, coalesce(c.special_needs, '') AS notes,
        CASE WHEN c.price_categories IS NULL OR c.price_categories = '' THEN []
             WHEN bl.all_ok THEN bl.tickets END AS tickets,
        c.cut_at, c.export_id, c.line_no, c.start_date, c.product_price, c.price_categories, c.product_title
    FROM cur c JOIN departure d USING (booking_id) JOIN payment p USING (booking_id)
    LEFT JOIN booking_lines bl USING (booking_id)
),
typed AS (SELECT * FROM typed_all WHERE start_ts IS NOT NULL),
keyed AS (
    SELECT t.*, strftime(day, '%d/%m/%y') || ' ' || product AS event_key,
        (SELECT coalesce(sum(x.qty), 0) FROM unnest(tickets) AS u(x)) AS ticket_qty
    FROM typed t WHERE paid IS NOT NULL AND tickets IS NOT NULL
),
book AS (
    SELECT event_key AS book_key,
        CASE WHEN event_prices IS NOT NULL THEN map_from_entries(
            list_transform(map_entries(event_prices), lambda e: {'key': e.key, 'value': CAST(e.value AS DECIMAL(12,2))})) END AS ev
    FROM price_book
),
valued AS (
    SELECT k.*, b.ev IS NOT NULL AS from_book,
        coalesce(b.ev, MAP {'Adult': 9.00::DECIMAL(12,2), 'Senior': 8.00::DECIMAL(12,2), 'Child': 7.00::DECIMAL(12,2)}) AS prices
    FROM keyed k LEFT JOIN book b ON k.event_key = b.book_key
),
priced AS (
    SELECT v.*,
        CAST((SELECT coalesce(sum(x.qty * coalesce(v.prices[x.ticket_type], 0)), 0) FROM unnest(v.tickets) AS u(x)) AS DECIMAL(18,2)) AS regular_value
    FROM valued v
),
priced2 AS (
    SELECT *, CAST(greatest(regular_value - paid, 0) AS DECIMAL(18,2)) AS saving,
        greatest(regular_value - paid, 0) > 0 AS is_reduced
    FROM priced
),
plines AS (
    SELECT p.day, p.product, p.is_reduced, p.event_key, p.booking_id, u.x.ticket_type AS ticket_type, u.x.qty AS qty
    FROM priced2 p, unnest(p.tickets) AS u(x)
)
"""

_WITH = "WITH " + _BASE

CURRENT_BOOKINGS_SQL = _WITH + """
SELECT booking_id, export_id, line_no, cut_at, CAST(versions AS BIGINT) AS versions, order_id, product_title, start_date,
    customer_first_name, customer_last_name, quantity, product_price, price_categories, special_needs, customer_email, booked_at
FROM cur
"""

READ_BOOKINGS_SQL = _WITH + """
SELECT export_id, line_no, source_file, cut_at, landed_at,
    CAST(row_number() OVER (ORDER BY cut_at, export_id, line_no) AS BIGINT) AS file_rank,
    replace(coalesce(booking_id, ''), '�', '') AS booking_id, replace(coalesce(order_id, ''), '�', '') AS order_id,
    replace(coalesce(product_title, ''), '�', '') AS product_title, replace(coalesce(start_date, ''), '�', '') AS start_date,
    replace(coalesce(customer_first_name, ''), '�', '') AS customer_first_name,
    replace(coalesce(customer_last_name, ''), '�', '') AS customer_last_name,
    replace(coalesce(quantity, ''), '�', '') AS quantity, replace(coalesce(product_price, ''), '�', '') AS product_price,
    replace(coalesce(price_categories, ''), '�', '') AS price_categories,
    replace(coalesce(special_needs, ''), '�', '') AS special_needs,
    replace(coalesce(customer_email, ''), '�', '') AS customer_email, replace(coalesce(booked_at, ''), '�', '') AS booked_at
FROM landed
"""

TYPED_BOOKINGS_SQL = _WITH + """
SELECT booking_id, order_id, product, start_ts, day, first_name, last_name, quantity, paid_text, paid, categories_text,
    notes, tickets, CAST(row_number() OVER (ORDER BY cut_at, export_id, line_no) AS BIGINT) AS rank
FROM typed
"""

INVALID_BOOKINGS_SQL = _WITH + """
SELECT booking_id, export_id, line_no, 'start_date' AS column_name, coalesce(start_date, '') AS value, 'bad date' AS reason
FROM typed_all WHERE start_ts IS NULL
UNION ALL
SELECT booking_id, export_id, line_no, 'product_price', coalesce(product_price, ''), 'bad price' FROM typed_all WHERE paid IS NULL
UNION ALL
SELECT booking_id, export_id, line_no, 'price_categories', coalesce(price_categories, ''), 'bad ticket line'
FROM typed_all WHERE tickets IS NULL
"""

TICKET_LINES_SQL = _WITH + """
SELECT l.booking_id, CAST(l.line_no AS INTEGER) AS line_no, l.ticket_type, l.qty, l.line_price
FROM checked_lines l JOIN booking_lines b USING (booking_id) WHERE b.all_ok
"""

NORMALIZE_DEPARTURES_SQL = _WITH + """
SELECT c.booking_id, c.start_date, d.start_ts, CAST(d.start_ts AS DATE) AS day FROM cur c JOIN departure d USING (booking_id)
"""

NORMALIZE_DEPARTURES_24H_SQL = _WITH + """
SELECT c.booking_id, c.start_date, d.start_ts_24h AS start_ts, CAST(d.start_ts_24h AS DATE) AS day
FROM cur c JOIN departure d USING (booking_id)
"""

NORMALIZE_PAYMENTS_SQL = _WITH + """
SELECT c.booking_id, c.product_price, p.paid_text, p.paid, p.paid IS NOT NULL AS is_valid FROM cur c JOIN payment p USING (booking_id)
"""

SHORTEN_PRODUCTS_SQL = _WITH + """
SELECT booking_id, product_title,
    regexp_replace(replace(replace(replace(coalesce(product_title, ''), 'Weekend', 'w/e'), '- Day Ticket', ''), 'Ticket', ''),
        '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS product_short
FROM cur
"""

TICKET_MIX_SQL = _WITH + """
SELECT booking_id, coalesce(array_to_string(list_transform(tickets, lambda t: substr(t.ticket_type, 1, 1) || ':' || CAST(t.qty AS VARCHAR)), ', '), '') AS ticket_mix
FROM typed_all WHERE tickets IS NOT NULL
"""

DEPARTURE_LABELS_SQL = _WITH + """
SELECT booking_id, start_ts, strftime(start_ts, '%H:%M') AS train_time, strftime(start_ts, '%d/%m') AS train_date,
    strftime(start_ts, '%a %d/%m') AS short_date, strftime(start_ts, '%d/%m/%y') AS day_key,
    upper(strftime(start_ts, '%A %B ') || CAST(day(start_ts) AS VARCHAR) ||
        CASE WHEN day(start_ts) IN (1, 21, 31) THEN 'st' WHEN day(start_ts) IN (2, 22) THEN 'nd'
             WHEN day(start_ts) IN (3, 23) THEN 'rd' ELSE 'th' END) AS heading
FROM typed
"""

PRICED_BOOKINGS_SQL = _WITH + """
SELECT booking_id, event_key, day, product, paid, regular_value, saving, is_reduced, CAST(ticket_qty AS BIGINT) AS tickets
FROM priced2
"""

EVENT_TOTALS_SQL = _WITH + """
SELECT day, product, CAST(count(*) AS BIGINT) AS total_orders, CAST(sum(ticket_qty) AS BIGINT) AS total_tickets,
    CAST(sum(paid) AS DECIMAL(18,2)) AS total_value, CAST(sum(saving) AS DECIMAL(18,2)) AS total_saving,
    CAST(0 AS DECIMAL(18,2)) AS total_extra_cost
FROM priced2 GROUP BY day, product
"""

_TYPE_RANK = "CASE ticket_type WHEN 'Adult' THEN 1 WHEN 'Senior' THEN 2 WHEN 'Child' THEN 3 ELSE 4 END"

EVENT_TICKET_COUNTS_SQL = _WITH + f"""
SELECT day, product, ticket_type, CAST({_TYPE_RANK} AS INTEGER) AS type_rank,
    CAST(sum(CASE WHEN NOT is_reduced THEN qty ELSE 0 END) AS BIGINT) AS full_qty,
    CAST(sum(CASE WHEN is_reduced THEN qty ELSE 0 END) AS BIGINT) AS reduced_qty,
    CAST(sum(qty) AS BIGINT) AS qty
FROM plines GROUP BY day, product, ticket_type
"""

EVENT_TICKET_TYPES_SQL = _WITH + f"""
, types AS (SELECT DISTINCT day, product, ticket_type FROM plines)
SELECT e.day, e.product,
    coalesce((SELECT string_agg(t.ticket_type, ', ' ORDER BY {_TYPE_RANK.replace('ticket_type', 't.ticket_type')}, t.ticket_type)
              FROM types t WHERE t.day = e.day AND t.product = e.product), '') AS ticket_types,
    CAST((SELECT count(*) FROM types t WHERE t.day = e.day AND t.product = e.product) AS INTEGER) AS type_count
FROM (SELECT DISTINCT day, product FROM priced2) e
"""

DAY_TOTALS_SQL = _WITH + """
SELECT day, CAST(count(*) AS BIGINT) AS num_orders, CAST(sum(ticket_qty) AS BIGINT) AS num_tickets,
    CAST(sum(paid) AS DECIMAL(18,2)) AS total_cost
FROM priced2 GROUP BY day
"""

DAY_TICKET_COUNTS_SQL = _WITH + f"""
SELECT day, ticket_type, CAST({_TYPE_RANK} AS INTEGER) AS type_rank, CAST(sum(qty) AS BIGINT) AS qty
FROM plines GROUP BY day, ticket_type
"""

GRAND_TOTALS_SQL = _WITH + """
SELECT CAST(coalesce(sum(paid), 0) AS DECIMAL(18,2)) AS total_value, CAST(count(*) AS BIGINT) AS total_orders,
    CAST(coalesce(sum(ticket_qty), 0) AS BIGINT) AS total_tickets
FROM priced2
"""

GRAND_TICKET_COUNTS_SQL = _WITH + f"""
, recoded AS (
    SELECT CASE WHEN ticket_type = 'Family Child' THEN 'Child' ELSE ticket_type END AS ticket_type, qty FROM plines
    UNION ALL SELECT 'Child', 0
)
SELECT ticket_type, CAST({_TYPE_RANK} AS INTEGER) AS type_rank, CAST(sum(qty) AS BIGINT) AS qty FROM recoded GROUP BY ticket_type
"""

EVENT_ROLLUP_SQL = _WITH + """
, ev AS (
    SELECT day, product, count(*) AS orders, sum(ticket_qty) AS tickets, sum(paid) AS value, sum(saving) AS saving,
        count(*) FILTER (WHERE is_reduced) AS reduced_orders
    FROM priced2 GROUP BY day, product
)
SELECT 'event' AS level, day, product, CAST(orders AS BIGINT) AS orders, CAST(tickets AS BIGINT) AS tickets,
    CAST(value AS DECIMAL(18,2)) AS value, CAST(saving AS DECIMAL(18,2)) AS saving, CAST(reduced_orders AS BIGINT) AS reduced_orders
FROM ev
UNION ALL
SELECT 'day', day, NULL, CAST(sum(orders) AS BIGINT), CAST(sum(tickets) AS BIGINT), CAST(sum(value) AS DECIMAL(18,2)),
    CAST(sum(saving) AS DECIMAL(18,2)), CAST(sum(reduced_orders) AS BIGINT)
FROM ev GROUP BY day
UNION ALL
SELECT 'grand', NULL, NULL, CAST(coalesce(sum(orders), 0) AS BIGINT), CAST(coalesce(sum(tickets), 0) AS BIGINT),
    CAST(coalesce(sum(value), 0) AS DECIMAL(18,2)), CAST(coalesce(sum(saving), 0) AS DECIMAL(18,2)),
    CAST(coalesce(sum(reduced_orders), 0) AS BIGINT)
FROM ev
"""

ORDER_SUMMARY_SQL = _WITH + """
SELECT order_id, CAST(count(*) AS BIGINT) AS bookings, CAST(count(DISTINCT (day, product)) AS BIGINT) AS events,
    CAST(sum(ticket_qty) AS BIGINT) AS tickets, CAST(sum(paid) AS DECIMAL(18,2)) AS paid,
    CAST(sum(saving) AS DECIMAL(18,2)) AS saving,
    arg_min(first_name, (cut_at, export_id, line_no)) AS first_name, arg_min(last_name, (cut_at, export_id, line_no)) AS last_name,
    min(day) AS first_day, max(day) AS last_day
FROM priced2 GROUP BY order_id
"""

PRODUCT_TOTALS_SQL = _WITH + """
SELECT product, CAST(count(DISTINCT day) AS BIGINT) AS days, CAST(count(*) AS BIGINT) AS orders,
    CAST(sum(ticket_qty) AS BIGINT) AS tickets, CAST(sum(paid) AS DECIMAL(18,2)) AS value,
    CAST(sum(saving) AS DECIMAL(18,2)) AS saving, CAST(count(*) FILTER (WHERE is_reduced) AS BIGINT) AS reduced_orders
FROM priced2 GROUP BY product
"""

_ORDERED_COUNTS = """string_agg(ticket_type || ':' || CAST(qty AS VARCHAR), ', ' ORDER BY
    CASE ticket_type WHEN 'Adult' THEN 1 WHEN 'Senior' THEN 2 WHEN 'Child' THEN 3 ELSE 4 END, ticket_type)"""

DEPARTURE_TOTALS_SQL = _WITH + f"""
, readable AS (
    SELECT *, (SELECT coalesce(sum(x.qty), 0) FROM unnest(tickets) AS u(x)) AS n FROM typed WHERE tickets IS NOT NULL
),
per_type AS (
    SELECT r.start_ts, r.product, u.x.ticket_type AS ticket_type, sum(u.x.qty) AS qty
    FROM readable r, unnest(r.tickets) AS u(x) GROUP BY ALL HAVING sum(u.x.qty) > 0
),
texts AS (SELECT start_ts, product, {_ORDERED_COUNTS} AS type_counts FROM per_type GROUP BY start_ts, product)
SELECT r.start_ts, r.product, CAST(count(*) AS BIGINT) AS bookings, CAST(sum(r.n) AS BIGINT) AS tickets,
    coalesce(any_value(t.type_counts), '') AS type_counts
FROM readable r LEFT JOIN texts t ON r.start_ts = t.start_ts AND r.product = t.product
GROUP BY r.start_ts, r.product
"""

DEPARTURE_SLOT_LOAD_SQL = _WITH + """
, readable AS (
    SELECT *, (SELECT coalesce(sum(x.qty), 0) FROM unnest(tickets) AS u(x)) AS n FROM typed WHERE tickets IS NOT NULL
)
SELECT strftime(start_ts, '%A') AS weekday, strftime(start_ts, '%H:%M') AS train_time,
    CAST(count(DISTINCT (start_ts, product)) AS BIGINT) AS departures, CAST(count(*) AS BIGINT) AS bookings,
    CAST(sum(n) AS BIGINT) AS tickets, CAST(sum(n) AS DOUBLE) / count(DISTINCT (start_ts, product)) AS tickets_per_departure
FROM readable GROUP BY 1, 2
"""

SEASON_TO_DATE_REVENUE_SQL = _WITH + """
, per_day AS (SELECT product, day, sum(paid) AS v, count(*) AS o FROM priced2 GROUP BY product, day)
SELECT product, day, CAST(v AS DECIMAL(18,2)) AS day_value, CAST(o AS BIGINT) AS day_orders,
    CAST(sum(v) OVER (PARTITION BY product ORDER BY day) AS DECIMAL(18,2)) AS cumulative_value,
    CAST(sum(o) OVER (PARTITION BY product ORDER BY day) AS BIGINT) AS cumulative_orders
FROM per_day
"""

TOP_EVENTS_BY_VALUE_SQL = _WITH + """
, ev AS (SELECT day, product, sum(paid) AS v, count(*) AS o FROM priced2 GROUP BY day, product)
SELECT product, CAST(rank AS INTEGER) AS rank, day, CAST(v AS DECIMAL(18,2)) AS total_value, CAST(o AS BIGINT) AS total_orders
FROM (SELECT *, row_number() OVER (PARTITION BY product ORDER BY v DESC, day) AS rank FROM ev) WHERE rank <= 10
"""

DISCOUNT_SUMMARY_BY_EVENT_SQL = _WITH + """
SELECT day, product, CAST(count(*) AS BIGINT) AS orders, CAST(count(*) FILTER (WHERE is_reduced) AS BIGINT) AS reduced_orders,
    CAST(sum(regular_value) AS DECIMAL(18,2)) AS regular_value, CAST(sum(saving) AS DECIMAL(18,2)) AS total_saving,
    CAST(count(*) FILTER (WHERE is_reduced) AS DOUBLE) / count(*) AS reduced_share,
    CASE WHEN sum(regular_value) <> 0 THEN CAST(sum(saving) AS DOUBLE) / CAST(sum(regular_value) AS DOUBLE) END AS discount_rate
FROM priced2 GROUP BY day, product
"""

REDUCED_BOOKINGS_SQL = _WITH + """
SELECT booking_id, order_id, last_name, event_key, paid, regular_value, saving,
    CAST(saving AS DOUBLE) / CAST(regular_value AS DOUBLE) AS saving_share
FROM priced2 WHERE is_reduced
"""

QUANTITY_MISMATCH_SQL = _WITH + """
SELECT * FROM (
    SELECT booking_id, quantity,
        CASE WHEN regexp_full_match(regexp_replace(quantity, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '[0-9]+')
             THEN TRY_CAST(regexp_replace(quantity, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS BIGINT) END AS shown,
        CAST((SELECT coalesce(sum(x.qty), 0) FROM unnest(tickets) AS u(x)) AS BIGINT) AS ticket_qty
    FROM typed WHERE tickets IS NOT NULL
) WHERE shown IS NULL OR shown <> ticket_qty
"""

UNPRICED_TICKET_TYPES_SQL = _WITH + """
SELECT p.event_key, u.x.ticket_type AS ticket_type, CAST(count(*) AS BIGINT) AS lines, CAST(sum(u.x.qty) AS BIGINT) AS qty,
    CASE WHEN any_value(p.from_book) THEN 'book' ELSE 'default' END AS list_source
FROM priced2 p, unnest(p.tickets) AS u(x)
WHERE NOT list_contains(map_keys(p.prices), u.x.ticket_type)
GROUP BY p.event_key, u.x.ticket_type
"""

PRICE_BOOK_ORPHANS_SQL = _WITH + r"""
, booked AS (SELECT DISTINCT strftime(day, '%d/%m/%y') || ' ' || product AS k FROM typed),
norm AS (
    SELECT regexp_replace(regexp_replace(lower(k), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '[ \t\n\r\f\v]+', ' ', 'g') AS n,
        min(k) AS near_key
    FROM booked GROUP BY 1
)
SELECT b.event_key, n.near_key, b.event_prices IS NOT NULL AS has_event_list, b.standard_prices IS NOT NULL AS has_standard_list
FROM price_book b LEFT JOIN norm n
    ON regexp_replace(regexp_replace(lower(b.event_key), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '[ \t\n\r\f\v]+', ' ', 'g') = n.n
WHERE b.event_key NOT IN (SELECT k FROM booked)
"""

DUPLICATE_BOOKING_ROWS_SQL = """
SELECT export_id, booking_id, CAST(count(*) AS BIGINT) AS copies, min(line_no) AS first_line, max(line_no) AS last_line,
    count(DISTINCT (order_id, product_title, start_date, customer_first_name, customer_last_name, quantity, product_price,
                    price_categories, special_needs, customer_email, booked_at)) = 1 AS identical
FROM booking_rows GROUP BY export_id, booking_id HAVING count(*) >= 2
"""

BOOKING_CHANGE_LOG_SQL = _WITH + """
, v AS (
    SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY cut_at, export_id, line_no) AS version_no FROM landed
),
pairs AS (
    SELECT n.*, o.order_id AS o_order_id, o.product_title AS o_product_title, o.start_date AS o_start_date,
        o.customer_first_name AS o_customer_first_name, o.customer_last_name AS o_customer_last_name,
        o.quantity AS o_quantity, o.product_price AS o_product_price, o.price_categories AS o_price_categories,
        o.special_needs AS o_special_needs, o.customer_email AS o_customer_email, o.booked_at AS o_booked_at
    FROM v n JOIN v o ON n.booking_id = o.booking_id AND n.version_no = o.version_no + 1
)
SELECT booking_id, CAST(version_no AS INTEGER) AS version_no, export_id, column_name, old_value, new_value FROM (
""" + "\nUNION ALL\n".join(
    f"    SELECT booking_id, version_no, export_id, '{c}' AS column_name, o_{c} AS old_value, {c} AS new_value "
    f"FROM pairs WHERE {c} IS DISTINCT FROM o_{c}"
    for c in ["order_id", "product_title", "start_date", "customer_first_name", "customer_last_name", "quantity",
              "product_price", "price_categories", "special_needs", "customer_email", "booked_at"]
) + "\n)"

SORT_BOOKINGS_SQL = _WITH + """
SELECT CAST(row_number() OVER (ORDER BY start_ts, lower(order_id), lower(booking_id), cut_at, export_id, line_no) AS BIGINT) AS position,
    booking_id, start_ts, order_id
FROM typed
"""

SORT_BY_CUSTOMER_SQL = _WITH + """
SELECT CAST(row_number() OVER (ORDER BY lower(last_name), lower(first_name), cut_at, export_id, line_no) AS BIGINT) AS position,
    booking_id, last_name, first_name
FROM typed
"""

_SECTIONS = _WITH + """
SELECT booking_id, {section} AS section, position, section_size, position = 1 AS is_first, position = section_size AS is_last
FROM (
    SELECT booking_id, {section},
        CAST(row_number() OVER (PARTITION BY {section} ORDER BY start_ts, lower(order_id), lower(booking_id), cut_at, export_id, line_no) AS BIGINT) AS position,
        CAST(count(*) OVER (PARTITION BY {section}) AS BIGINT) AS section_size
    FROM typed
)
"""
MARK_DEPARTURE_SECTIONS_SQL = _SECTIONS.replace("{section}", "start_ts")
MARK_DAY_SECTIONS_SQL = _SECTIONS.replace("{section}", "day")

_GROUPS = _WITH + """
SELECT {keys}, CAST(count(*) AS BIGINT) AS bookings,
    arg_min(booking_id, (start_ts, lower(order_id), lower(booking_id), cut_at, export_id, line_no)) AS first_booking_id,
    arg_max(booking_id, (start_ts, lower(order_id), lower(booking_id), cut_at, export_id, line_no)) AS last_booking_id,
    CAST(row_number() OVER (ORDER BY min((start_ts, lower(order_id), lower(booking_id), cut_at, export_id, line_no))) AS BIGINT) AS group_order
FROM typed GROUP BY {keys}
"""
BOOKINGS_BY_DAY_SQL = _GROUPS.replace("{keys}", "day")
BOOKINGS_BY_PRODUCT_SQL = _GROUPS.replace("{keys}", "product")
BOOKINGS_BY_EVENT_SQL = _GROUPS.replace("{keys}", "day, product")

TICKET_TYPE_ORDER_SQL = _WITH + f"""
SELECT ticket_type, CAST({_TYPE_RANK} AS INTEGER) AS type_rank,
    CAST(row_number() OVER (ORDER BY {_TYPE_RANK}, ticket_type) AS BIGINT) AS position,
    CAST(count(*) AS BIGINT) AS lines, CAST(sum(qty) AS BIGINT) AS qty
FROM checked_lines l JOIN booking_lines b USING (booking_id) WHERE b.all_ok GROUP BY ticket_type
"""

EXPORT_FILE_SUMMARY_SQL = _WITH + r"""
, firsts AS (
    SELECT booking_id, arg_min(export_id, (cut_at, export_id)) AS first_export FROM landed GROUP BY booking_id
),
new_counts AS (SELECT first_export AS export_id, count(*) AS n FROM firsts GROUP BY 1),
row_dep AS (
    SELECT l.*, regexp_extract(replace(regexp_replace(start_date, '([0-9])(st|nd|rd|th)', '\1', 'g'), ',', ''),
            '^([A-Za-z]+) ([A-Za-z]+) ([0-9]{1,2}) ([0-9]{4}) ([0-9]{1,2}):([0-9]{2}) ([AaPp][Mm])$',
            ['wd', 'mo', 'd', 'y', 'h', 'mi', 'ap']) AS m
    FROM landed l
),
row_bad AS (
    SELECT r.export_id, r.booking_id,
        (CASE WHEN lower(m.wd) IN ('monday','tuesday','wednesday','thursday','friday','saturday','sunday')
              AND TRY_CAST(m.h AS INTEGER) BETWEEN 1 AND 12
              AND list_position(['january','february','march','april','may','june','july','august','september',
                       'october','november','december'], lower(m.mo)) IS NOT NULL
              THEN TRY(make_timestamp(CAST(m.y AS BIGINT), list_position(['january','february','march','april','may','june','july','august','september',
                       'october','november','december'], lower(m.mo)), CAST(m.d AS BIGINT),
                       (TRY_CAST(m.h AS INTEGER) % 12) + CASE WHEN upper(m.ap) = 'PM' THEN 12 ELSE 0 END, CAST(m.mi AS BIGINT), 0.0)) END) IS NULL
        OR NOT coalesce(regexp_full_match(regexp_replace(coalesce(replace(replace(r.product_price, '&pound;', ''), '£', ''), ''),
              '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '[0-9]+(\.[0-9]{1,2})?'), false)
        OR r.bad_lines AS bad
    FROM (
        SELECT rd.*, coalesce((
            SELECT bool_or(NOT coalesce(
                strpos(x, ':') > 0
                AND regexp_full_match(coalesce(string_split_regex(regexp_replace(substr(x, strpos(x, ':') + 1), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '[ \t\n\r\f\v]+')[1], ''), '[0-9]+')
                AND (string_split_regex(regexp_replace(substr(x, strpos(x, ':') + 1), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '[ \t\n\r\f\v]+')[2] IS NULL
                     OR regexp_full_match(regexp_replace(regexp_replace(string_split_regex(regexp_replace(substr(x, strpos(x, ':') + 1), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '[ \t\n\r\f\v]+')[2], '^\((.*)\)$', '\1'), '^(£|&pound;)', ''), '[0-9]+(\.[0-9]+)?')),
                false))
            FROM unnest(CASE WHEN rd.price_categories IS NULL OR rd.price_categories = '' THEN []
                        ELSE string_split_regex(regexp_replace(rd.price_categories, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') END) AS u(x)
        ), false) AS bad_lines
        FROM row_dep rd
    ) r
),
per_export AS (
    SELECT export_id, count(*) AS row_count, count(DISTINCT booking_id) AS booking_count, count(*) FILTER (WHERE bad) AS bad_rows
    FROM row_bad GROUP BY export_id
)
SELECT f.export_id, f.file_name, f.source, f.cut_at, f.landed_at,
    CAST(coalesce(p.row_count, 0) AS BIGINT) AS row_count, CAST(coalesce(p.booking_count, 0) AS BIGINT) AS booking_count,
    CAST(coalesce(n.n, 0) AS BIGINT) AS new_bookings, CAST(coalesce(p.bad_rows, 0) AS BIGINT) AS bad_rows,
    CAST(floor(epoch_us(f.landed_at) / 1000000.0 - epoch_us(f.cut_at) / 1000000.0) AS BIGINT) AS delay_seconds,
    coalesce(p.row_count, 0) = 0 AS is_empty,
    floor(epoch_us(f.landed_at) / 1000000.0 - epoch_us(f.cut_at) / 1000000.0) > 86400 AS is_late
FROM export_files f LEFT JOIN per_export p USING (export_id) LEFT JOIN new_counts n USING (export_id)
"""

INGEST_SNAPSHOT_SQL = """
WITH chosen AS (
    SELECT arg_max(export_id, (landed_at, export_id)) AS export_id
    FROM export_files WHERE export_id IN (SELECT export_id FROM booking_rows)
)
SELECT r.export_id, r.line_no, f.file_name AS source_file, f.landed_at AS loaded_at, r.order_id, r.booking_id,
    r.product_title, r.start_date, r.customer_first_name, r.customer_last_name, r.quantity, r.product_price,
    r.price_categories, r.special_needs, r.customer_email, r.booked_at
FROM booking_rows r JOIN chosen c USING (export_id) JOIN export_files f USING (export_id)
"""

LOAD_PRICE_BOOK_SQL = r"""
WITH lists AS (
    SELECT event_key, 'event' AS list_name, event_prices AS prices FROM price_book
    UNION ALL SELECT event_key, 'standard', standard_prices FROM price_book
),
stated AS (
    SELECT *, CASE WHEN prices IS NULL THEN 'absent' WHEN cardinality(prices) = 0 THEN 'empty' ELSE 'listed' END AS state FROM lists
),
rows AS (
    SELECT event_key, list_name, state, unnest(map_entries(prices)) AS e FROM stated WHERE state = 'listed'
    UNION ALL
    SELECT event_key, list_name, state, NULL FROM stated WHERE state <> 'listed'
)
SELECT event_key, list_name, e.key AS ticket_type, state, CAST(e.value AS DECIMAL(12,2)) AS price,
    CASE WHEN regexp_full_match(split_part(event_key, ' ', 1), '[0-9]{2}/[0-9]{2}/[0-9]{2}')
         THEN TRY(make_date(2000 + CAST(split_part(split_part(event_key, ' ', 1), '/', 3) AS INTEGER),
                            CAST(split_part(split_part(event_key, ' ', 1), '/', 2) AS INTEGER),
                            CAST(split_part(split_part(event_key, ' ', 1), '/', 1) AS INTEGER))) END AS key_day,
    CASE WHEN strpos(event_key, ' ') > 0 THEN substr(event_key, strpos(event_key, ' ') + 1) END AS key_product
FROM rows
"""

_CHECKED_EDITS = r"""
WITH rows AS (SELECT DISTINCT * FROM price_edits),
checked AS (
    SELECT *, regexp_replace(price_text, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS price,
        CASE WHEN ticket_name = '' THEN 'blank name'
             WHEN regexp_replace(price_text, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') = '' THEN 'blank price'
             WHEN NOT regexp_full_match(regexp_replace(price_text, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '[0-9]+(\.[0-9]+)?') THEN 'bad price'
        END AS invalid
    FROM rows
),
reasons AS (
    SELECT c.*, coalesce(invalid, CASE WHEN EXISTS (
        SELECT 1 FROM checked l WHERE l.edit_id = c.edit_id AND l.list_name = c.list_name
            AND l.ticket_name = c.ticket_name AND l.row_no > c.row_no AND l.invalid IS NULL) THEN 'repeated name' END) AS reason
    FROM checked c
)
"""

REJECTED_PRICE_EDITS_SQL = _CHECKED_EDITS + """
SELECT edit_id, list_name, row_no, event_key, ticket_name, price_text, reason FROM reasons WHERE reason IS NOT NULL
"""

DEPARTURE_SHEET_SQL = _WITH + """
, kept AS (SELECT * FROM typed WHERE contains(product, 'Day Rover')),
rows AS (
    SELECT start_ts, 1 AS kind, lower(order_id) AS o, lower(booking_id) AS b, cut_at, export_id, line_no,
        'booking' AS row_kind, order_id AS "order", booking_id AS booking, first_name, last_name, quantity AS qty,
        '' AS issued, '' AS infants, '' AS qr, paid_text AS paid, categories_text AS price_categories
    FROM kept
    UNION ALL
    SELECT start_ts, 0, NULL, NULL, NULL, NULL, NULL, 'heading', '',
        upper(strftime(start_ts, '%A %B ') || CAST(day(start_ts) AS VARCHAR) ||
            CASE WHEN day(start_ts) IN (1, 21, 31) THEN 'st' WHEN day(start_ts) IN (2, 22) THEN 'nd'
                 WHEN day(start_ts) IN (3, 23) THEN 'rd' ELSE 'th' END),
        '', '', '', '', '', '', '', ''
    FROM (SELECT DISTINCT start_ts FROM kept)
)
SELECT CAST(row_number() OVER (ORDER BY start_ts, kind, o, b, cut_at, export_id, line_no) AS BIGINT) AS position,
    row_kind, start_ts, "order", booking, first_name, last_name, qty, issued, infants, qr, paid, price_categories
FROM rows
"""

WRITE_SHEET_CSV_SQL = """
SELECT position AS record_no, "order", booking, first_name, last_name, qty, issued, infants, qr, paid, price_categories
FROM (
""" + DEPARTURE_SHEET_SQL + """
)
"""

CUSTOMER_LIST_SQL = _WITH + """
SELECT CAST(row_number() OVER (ORDER BY lower(last_name), lower(first_name), cut_at, export_id, line_no) AS BIGINT) AS position,
    order_id AS "order", booking_id AS booking, strftime(start_ts, '%d/%m') AS date, strftime(start_ts, '%H:%M') AS train,
    first_name, last_name, quantity AS qty, paid_text AS paid, categories_text AS price_categories, notes
FROM typed
"""

_RANK = "CASE {t} WHEN 'Adult' THEN 1 WHEN 'Senior' THEN 2 WHEN 'Child' THEN 3 ELSE 4 END"

CUSTOMER_SEARCH_SQL = f"""
SELECT * FROM ({CUSTOMER_LIST_SQL})
WHERE list_bool_or(list_transform(["order", booking, date, train, first_name, last_name, qty, paid, price_categories, notes],
    lambda cell: contains(lower(cell), 'young')))
"""

REVENUE_BREAKDOWN_SQL = _WITH + """
, ev AS (
    SELECT day, product, count(*) AS o, sum(ticket_qty) AS t, sum(paid) AS v, sum(saving) AS s,
        min((start_ts, lower(order_id), lower(booking_id), cut_at, export_id, line_no)) AS first_key
    FROM priced2 GROUP BY day, product
),
counts AS (
    SELECT day, product, ticket_type,
        sum(CASE WHEN NOT is_reduced THEN qty ELSE 0 END) AS fq, sum(CASE WHEN is_reduced THEN qty ELSE 0 END) AS rq
    FROM plines GROUP BY day, product, ticket_type
),
texts AS (
    SELECT day, product,
        string_agg(CASE WHEN fq > 0 THEN ticket_type || ':' || CAST(fq AS VARCHAR) END, ', ' ORDER BY """ + _RANK.format(t="ticket_type") + """, ticket_type) AS full_counts,
        string_agg(CASE WHEN rq > 0 THEN ticket_type || ':' || CAST(rq AS VARCHAR) END, ', ' ORDER BY """ + _RANK.format(t="ticket_type") + """, ticket_type) AS reduced_counts,
        string_agg(ticket_type, ', ' ORDER BY """ + _RANK.format(t="ticket_type") + """, ticket_type) AS ticket_types
    FROM counts GROUP BY day, product
),
grand_types AS (
    SELECT ticket_type, sum(qty) AS qty FROM (
        SELECT CASE WHEN ticket_type = 'Family Child' THEN 'Child' ELSE ticket_type END AS ticket_type, qty FROM plines
        UNION ALL SELECT 'Child', 0
    ) GROUP BY ticket_type
)
SELECT 'event' AS row_kind, e.day, e.product, CAST(row_number() OVER (ORDER BY e.first_key) AS BIGINT) AS event_order,
    CAST(e.o AS BIGINT) AS total_orders, CAST(e.t AS BIGINT) AS total_tickets, CAST(e.v AS DECIMAL(18,2)) AS total_value,
    CAST(e.s AS DECIMAL(18,2)) AS total_saving, CAST(0 AS DECIMAL(18,2)) AS total_extra_cost,
    coalesce(x.full_counts, '') AS full_counts, coalesce(x.reduced_counts, '') AS reduced_counts,
    coalesce(x.ticket_types, '') AS ticket_types
FROM ev e LEFT JOIN texts x ON e.day = x.day AND e.product = x.product
UNION ALL
SELECT 'grand', NULL, NULL, NULL, CAST(count(*) AS BIGINT), CAST(coalesce(sum(ticket_qty), 0) AS BIGINT),
    CAST(coalesce(sum(paid), 0) AS DECIMAL(18,2)), CAST(coalesce(sum(saving), 0) AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2)),
    (SELECT string_agg(ticket_type || ':' || CAST(qty AS VARCHAR), ', ' ORDER BY """ + _RANK.format(t="ticket_type") + """, ticket_type) FROM grand_types),
    NULL, NULL
FROM priced2
"""

DAY_SHEET_SQL = _WITH + """
, countable AS (
    SELECT *, (SELECT coalesce(sum(x.qty), 0) FROM unnest(tickets) AS u(x)) AS n FROM typed
    WHERE paid IS NOT NULL AND tickets IS NOT NULL
),
day_types AS (
    SELECT c.day, u.x.ticket_type AS ticket_type, sum(u.x.qty) AS qty FROM countable c, unnest(c.tickets) AS u(x) GROUP BY ALL
),
day_texts AS (
    SELECT day, string_agg(ticket_type || ':' || CAST(qty AS VARCHAR), ', ' ORDER BY """ + _RANK.format(t="ticket_type") + """, ticket_type) AS ticket_totals
    FROM day_types GROUP BY day
),
rows AS (
    SELECT day, 1 AS kind, start_ts AS ts, lower(order_id) AS o, lower(booking_id) AS b, cut_at, export_id, line_no,
        'booking' AS row_kind, NULL AS heading, order_id AS "order", booking_id AS booking, strftime(start_ts, '%H:%M') AS train,
        first_name, last_name, quantity AS qty, '' AS issued, '' AS infants, paid_text AS paid,
        categories_text AS price_categories, notes,
        CAST(NULL AS BIGINT) AS total_orders, CAST(NULL AS BIGINT) AS total_tickets,
        CAST(NULL AS DECIMAL(18,2)) AS total_paid, NULL AS ticket_totals
    FROM typed
    UNION ALL
    SELECT day, 0, NULL, NULL, NULL, NULL, NULL, NULL, 'heading',
        upper(strftime(day, '%A %B ') || CAST(day(day) AS VARCHAR) ||
            CASE WHEN day(day) IN (1, 21, 31) THEN 'st' WHEN day(day) IN (2, 22) THEN 'nd'
                 WHEN day(day) IN (3, 23) THEN 'rd' ELSE 'th' END),
        NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
    FROM (SELECT DISTINCT day FROM typed)
    UNION ALL
    SELECT c.day, 2, NULL, NULL, NULL, NULL, NULL, NULL, 'totals', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
        NULL, NULL, CAST(count(*) AS BIGINT), CAST(sum(c.n) AS BIGINT), CAST(sum(c.paid) AS DECIMAL(18,2)),
        coalesce(any_value(t.ticket_totals), '')
    FROM countable c LEFT JOIN day_texts t ON c.day = t.day GROUP BY c.day
)
SELECT CAST(row_number() OVER (ORDER BY day, kind, ts NULLS FIRST, o NULLS FIRST, b NULLS FIRST, cut_at NULLS FIRST,
        export_id NULLS FIRST, line_no NULLS FIRST) AS BIGINT) AS position,
    row_kind, day, heading, "order", booking, train, first_name, last_name, qty, issued, infants, paid, price_categories,
    notes, total_orders, total_tickets, total_paid, ticket_totals
FROM rows
"""

COMMAND_LINE_BREAKDOWN_SQL = _WITH + """
, kept AS (
    SELECT *, CAST(start_ts_24h AS DATE) AS day24,
        CAST((SELECT coalesce(sum(x.qty * CASE x.ticket_type WHEN 'Adult' THEN 9.00 WHEN 'Senior' THEN 8.00
                                                             WHEN 'Child' THEN 7.00 ELSE 0 END), 0)
              FROM unnest(tickets) AS u(x)) AS DECIMAL(18,2)) AS regular
    FROM typed_all WHERE start_ts_24h IS NOT NULL AND paid IS NOT NULL AND tickets IS NOT NULL
),
scored AS (SELECT *, CAST(greatest(regular - paid, 0) AS DECIMAL(18,2)) AS saving, regular - paid > 0 AS reduced FROM kept),
ev AS (
    SELECT day24 AS day, product, count(*) AS o, sum(paid) AS v, sum(saving) AS s, min((cut_at, export_id, line_no)) AS first_key
    FROM scored GROUP BY day24, product
),
lines AS (
    SELECT s.day24 AS day, s.product, s.reduced, s.tickets[u.i].ticket_type AS ticket_type, s.tickets[u.i].qty AS qty,
        (s.cut_at, s.export_id, s.line_no, u.i) AS seen
    FROM scored s, unnest(generate_series(1, len(s.tickets))) AS u(i)
),
per_type AS (SELECT day, product, reduced, ticket_type, sum(qty) AS qty, min(seen) AS seen FROM lines GROUP BY ALL),
texts AS (
    SELECT day, product,
        string_agg(CASE WHEN NOT reduced THEN ticket_type || ':' || CAST(qty AS VARCHAR) END, ', ' ORDER BY seen) AS full_counts,
        string_agg(CASE WHEN reduced THEN ticket_type || ':' || CAST(qty AS VARCHAR) END, ', ' ORDER BY seen) AS reduced_counts
    FROM per_type GROUP BY day, product
)
SELECT e.day, e.product, CAST(row_number() OVER (ORDER BY e.first_key) AS BIGINT) AS event_order,
    CAST(e.o AS BIGINT) AS total_orders, CAST(e.v AS DECIMAL(18,2)) AS total_value, CAST(e.s AS DECIMAL(18,2)) AS total_saving,
    CAST(0 AS DECIMAL(18,2)) AS total_extra_cost, coalesce(t.full_counts, '') AS full_counts,
    coalesce(t.reduced_counts, '') AS reduced_counts
FROM ev e LEFT JOIN texts t ON e.day = t.day AND e.product = t.product
"""

EVENT_PRICE_LOOKUP_SQL = _WITH + """
, events AS (SELECT DISTINCT strftime(day, '%d/%m/%y') || ' ' || product AS event_key FROM typed),
rounded AS (
    SELECT event_key AS k,
        CASE WHEN event_prices IS NOT NULL THEN map_from_entries(list_transform(map_entries(event_prices),
            lambda e: {'key': e.key, 'value': CAST(e.value AS DECIMAL(12,2))})) END AS ev,
        CASE WHEN standard_prices IS NOT NULL THEN map_from_entries(list_transform(map_entries(standard_prices),
            lambda e: {'key': e.key, 'value': CAST(e.value AS DECIMAL(12,2))})) END AS st
    FROM price_book
)
SELECT e.event_key,
    coalesce(r.ev, MAP {'Adult': 9.00::DECIMAL(12,2), 'Senior': 8.00::DECIMAL(12,2), 'Child': 7.00::DECIMAL(12,2)}) AS event_prices,
    CASE WHEN r.ev IS NOT NULL THEN 'book' ELSE 'default' END AS event_source,
    coalesce(r.st, MAP {'Adult': 9.00::DECIMAL(12,2), 'Senior': 8.00::DECIMAL(12,2), 'Child': 7.00::DECIMAL(12,2)}) AS standard_prices,
    CASE WHEN r.st IS NOT NULL THEN 'book' ELSE 'default' END AS standard_source
FROM events e LEFT JOIN rounded r ON e.event_key = r.k
"""

UPSERT_EVENT_PRICES_SQL = _CHECKED_EDITS + """
, winners AS (SELECT event_key, arg_max(edit_id, (posted_at, edit_id)) AS edit_id FROM price_edits GROUP BY event_key),
kept AS (SELECT r.* FROM reasons r JOIN winners w USING (event_key, edit_id) WHERE r.reason IS NULL),
lists AS (
    SELECT w.event_key, w.edit_id,
        coalesce(map_from_entries(list({'key': k.ticket_name, 'value': CAST(k.price AS DOUBLE)}) FILTER (WHERE k.list_name = 'event')),
                 MAP {}) AS event_prices,
        coalesce(map_from_entries(list({'key': k.ticket_name, 'value': CAST(k.price AS DOUBLE)}) FILTER (WHERE k.list_name = 'standard')),
                 MAP {}) AS standard_prices
    FROM winners w LEFT JOIN kept k ON w.event_key = k.event_key AND w.edit_id = k.edit_id
    GROUP BY w.event_key, w.edit_id
)
SELECT event_key, event_prices, standard_prices, CAST(NULL AS BIGINT) AS edit_id
FROM price_book WHERE event_key NOT IN (SELECT event_key FROM winners)
UNION ALL
SELECT event_key, event_prices, standard_prices, edit_id FROM lists
"""

PRICE_LIST_HISTORY_SQL = _CHECKED_EDITS + """
, subs AS (SELECT DISTINCT event_key, edit_id, posted_at FROM price_edits),
kept AS (SELECT * FROM reasons WHERE reason IS NULL),
lists AS (
    SELECT s.event_key, s.edit_id, s.posted_at,
        coalesce(map_from_entries(list({'key': k.ticket_name, 'value': CAST(k.price AS DOUBLE)} ORDER BY k.ticket_name, CAST(k.price AS DOUBLE))
                 FILTER (WHERE k.list_name = 'event')), MAP {}) AS event_prices,
        coalesce(map_from_entries(list({'key': k.ticket_name, 'value': CAST(k.price AS DOUBLE)} ORDER BY k.ticket_name, CAST(k.price AS DOUBLE))
                 FILTER (WHERE k.list_name = 'standard')), MAP {}) AS standard_prices
    FROM subs s LEFT JOIN kept k ON s.event_key = k.event_key AND s.edit_id = k.edit_id
    GROUP BY s.event_key, s.edit_id, s.posted_at
)
SELECT event_key, CAST(row_number() OVER w AS INTEGER) AS submission_no, edit_id, posted_at, event_prices, standard_prices,
    coalesce(lag(event_prices) OVER w IS DISTINCT FROM event_prices
             OR lag(standard_prices) OVER w IS DISTINCT FROM standard_prices, true) AS changed
FROM lists
WINDOW w AS (PARTITION BY event_key ORDER BY posted_at, edit_id)
"""

_DEFAULT_LIST = "MAP {'Adult': 9.0::DOUBLE, 'Senior': 8.0::DOUBLE, 'Child': 7.0::DOUBLE}"

PRICE_CHANGE_IMPACT_SQL = _WITH + f"""
, history AS ({PRICE_LIST_HISTORY_SQL}),
steps AS (
    SELECT h.edit_id, h.event_key, h.posted_at, h.event_prices AS after_list, lead(h.edit_id) OVER w IS NULL AS is_in_force,
        coalesce(CASE WHEN h.submission_no = 1 THEN b.event_prices ELSE lag(h.event_prices) OVER w END, {_DEFAULT_LIST}) AS before_list
    FROM history h LEFT JOIN price_book b ON b.event_key = h.event_key
    WINDOW w AS (PARTITION BY h.event_key ORDER BY h.submission_no)
),
sold AS (
    SELECT s.edit_id,
        greatest((SELECT coalesce(sum(x.qty * coalesce(CAST(s.before_list[x.ticket_type] AS DECIMAL(12,2)), 0)), 0) FROM unnest(k.tickets) AS u(x)) - k.paid, 0) AS before,
        greatest((SELECT coalesce(sum(x.qty * coalesce(CAST(s.after_list[x.ticket_type] AS DECIMAL(12,2)), 0)), 0) FROM unnest(k.tickets) AS u(x)) - k.paid, 0) AS after
    FROM steps s JOIN keyed k ON k.event_key = s.event_key
)
SELECT s.edit_id, s.event_key, s.posted_at, CAST(count(o.edit_id) AS BIGINT) AS total_orders,
    CAST(coalesce(sum(o.before), 0) AS DECIMAL(18,2)) AS saving_before, CAST(coalesce(sum(o.after), 0) AS DECIMAL(18,2)) AS saving_after,
    CAST(count(*) FILTER (WHERE o.before > 0) AS BIGINT) AS reduced_before, CAST(count(*) FILTER (WHERE o.after > 0) AS BIGINT) AS reduced_after, s.is_in_force
FROM steps s LEFT JOIN sold o ON o.edit_id = s.edit_id
GROUP BY s.edit_id, s.event_key, s.posted_at, s.is_in_force
"""


def _plain(text: str) -> str:
    """Lower case with single inner spaces and none outside."""
    return f"regexp_replace(regexp_replace(lower({text}), '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')"


REPAIRED_BREAKDOWN_SQL = _WITH + f"""
, counted AS (SELECT product, {_plain("product")} AS plain, count(*) AS n FROM priced2 GROUP BY product),
usual AS (SELECT plain, product AS name FROM counted QUALIFY row_number() OVER (PARTITION BY plain ORDER BY n DESC, product) = 1),
named AS (SELECT p.*, u.name FROM priced2 p JOIN usual u ON u.plain = {_plain("p.product")}),
lists AS (
    SELECT e.day, e.name, b.event_prices
    FROM (SELECT DISTINCT day, name FROM named) e
    JOIN price_book b ON b.event_prices IS NOT NULL AND {_plain("b.event_key")} = {_plain("strftime(e.day, '%d/%m/%y') || ' ' || e.name")}
    QUALIFY row_number() OVER (PARTITION BY e.day, e.name ORDER BY b.event_key <> strftime(e.day, '%d/%m/%y') || ' ' || e.name, b.event_key) = 1
),
listed AS (SELECT n.*, coalesce(l.event_prices, {_DEFAULT_LIST}) AS used FROM named n LEFT JOIN lists l ON l.day = n.day AND l.name = n.name),
mended AS (
    SELECT *, greatest((SELECT coalesce(sum(x.qty * coalesce(CAST(CASE WHEN list_contains(map_keys(used), x.ticket_type) THEN used[x.ticket_type]
        ELSE used[list_sort(list_filter(map_keys(used), lambda k: {_plain("k")} = {_plain("x.ticket_type")}))[1]] END AS DECIMAL(12,2)), 0)), 0)
        FROM unnest(tickets) AS u(x)) - paid, 0) AS true_saving
    FROM listed
)
SELECT day, name AS product, CAST(count(DISTINCT product) AS BIGINT) AS titles, CAST(count(*) AS BIGINT) AS total_orders, CAST(sum(ticket_qty) AS BIGINT) AS total_tickets,
    CAST(sum(paid) AS DECIMAL(18,2)) AS total_value, CAST(sum(saving) AS DECIMAL(18,2)) AS reported_saving, CAST(sum(true_saving) AS DECIMAL(18,2)) AS total_saving
FROM mended GROUP BY day, name
"""

RESULT_SQL = {
    "customer_search": CUSTOMER_SEARCH_SQL,
    "price_change_impact": PRICE_CHANGE_IMPACT_SQL,
    "repaired_breakdown": REPAIRED_BREAKDOWN_SQL,
    "current_bookings": CURRENT_BOOKINGS_SQL,
    "read_bookings": READ_BOOKINGS_SQL,
    "typed_bookings": TYPED_BOOKINGS_SQL,
    "invalid_bookings": INVALID_BOOKINGS_SQL,
    "ticket_lines": TICKET_LINES_SQL,
    "normalize_departures": NORMALIZE_DEPARTURES_SQL,
    "normalize_departures_24h": NORMALIZE_DEPARTURES_24H_SQL,
    "normalize_payments": NORMALIZE_PAYMENTS_SQL,
    "shorten_products": SHORTEN_PRODUCTS_SQL,
    "ticket_mix": TICKET_MIX_SQL,
    "departure_labels": DEPARTURE_LABELS_SQL,
    "priced_bookings": PRICED_BOOKINGS_SQL,
    "event_totals": EVENT_TOTALS_SQL,
    "event_ticket_counts": EVENT_TICKET_COUNTS_SQL,
    "event_ticket_types": EVENT_TICKET_TYPES_SQL,
    "day_totals": DAY_TOTALS_SQL,
    "day_ticket_counts": DAY_TICKET_COUNTS_SQL,
    "grand_totals": GRAND_TOTALS_SQL,
    "grand_ticket_counts": GRAND_TICKET_COUNTS_SQL,
    "event_rollup": EVENT_ROLLUP_SQL,
    "order_summary": ORDER_SUMMARY_SQL,
    "product_totals": PRODUCT_TOTALS_SQL,
    "departure_totals": DEPARTURE_TOTALS_SQL,
    "departure_slot_load": DEPARTURE_SLOT_LOAD_SQL,
    "season_to_date_revenue": SEASON_TO_DATE_REVENUE_SQL,
    "top_events_by_value": TOP_EVENTS_BY_VALUE_SQL,
    "discount_summary_by_event": DISCOUNT_SUMMARY_BY_EVENT_SQL,
    "reduced_bookings": REDUCED_BOOKINGS_SQL,
    "quantity_mismatch": QUANTITY_MISMATCH_SQL,
    "unpriced_ticket_types": UNPRICED_TICKET_TYPES_SQL,
    "price_book_orphans": PRICE_BOOK_ORPHANS_SQL,
    "duplicate_booking_rows": DUPLICATE_BOOKING_ROWS_SQL,
    "booking_change_log": BOOKING_CHANGE_LOG_SQL,
    "sort_bookings": SORT_BOOKINGS_SQL,
    "sort_by_customer": SORT_BY_CUSTOMER_SQL,
    "mark_departure_sections": MARK_DEPARTURE_SECTIONS_SQL,
    "mark_day_sections": MARK_DAY_SECTIONS_SQL,
    "bookings_by_day": BOOKINGS_BY_DAY_SQL,
    "bookings_by_product": BOOKINGS_BY_PRODUCT_SQL,
    "bookings_by_event": BOOKINGS_BY_EVENT_SQL,
    "ticket_type_order": TICKET_TYPE_ORDER_SQL,
    "export_file_summary": EXPORT_FILE_SUMMARY_SQL,
    "ingest_snapshot": INGEST_SNAPSHOT_SQL,
    "load_price_book": LOAD_PRICE_BOOK_SQL,
    "rejected_price_edits": REJECTED_PRICE_EDITS_SQL,
    "departure_sheet": DEPARTURE_SHEET_SQL,
    "customer_list": CUSTOMER_LIST_SQL,
    "write_sheet_csv": WRITE_SHEET_CSV_SQL,
    "revenue_breakdown": REVENUE_BREAKDOWN_SQL,
    "day_sheet": DAY_SHEET_SQL,
    "command_line_breakdown": COMMAND_LINE_BREAKDOWN_SQL,
    "event_price_lookup": EVENT_PRICE_LOOKUP_SQL,
    "upsert_event_prices": UPSERT_EVENT_PRICES_SQL,
    "price_list_history": PRICE_LIST_HISTORY_SQL,
}
