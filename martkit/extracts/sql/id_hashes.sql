-- The absolute 32-bit Murmur3 hash, with seed 42, of the decimal text of each id in the tables.
-- Bytes left over after the last whole block are each mixed in as a block, as Spark does.
WITH ids AS (
    SELECT booking_id AS id FROM bookings UNION SELECT customer_id FROM bookings
    UNION SELECT destination_id FROM destinations UNION SELECT tour_id FROM tours
    UNION SELECT supplier_id FROM suppliers UNION SELECT user_id FROM supplier_accounts
), bytes AS (
    SELECT id, [ord(letter)::HUGEINT FOR letter IN string_split(id::VARCHAR, '')] AS b, length(id::VARCHAR) AS size
    FROM ids
    WHERE id IS NOT NULL
), blocks AS (
    SELECT id, size, [b[i] + (b[i + 1] << 8) + (b[i + 2] << 16) + (b[i + 3] << 24) FOR i IN range(1, size - 2, 4)]
                     || b[size // 4 * 4 + 1:] AS words
    FROM bytes
), scrambled AS (
    SELECT id, size, [((k << 15) + (k >> 17)) * 461845907 % 4294967296
                      FOR k IN [word * 3432918353 % 4294967296 FOR word IN words]] AS words
    FROM blocks
), mixed AS (
    SELECT id, xor(list_reduce([42::HUGEINT] || words,
                               lambda h, k: (((xor(h, k) << 13) + (xor(h, k) >> 19)) * 5 + 3864292196) % 4294967296),
                   size) AS h1
    FROM scrambled
), finished AS (
    SELECT id, xor(h1, h1 >> 16) * 2246822507 % 4294967296 AS h2, xor(h2, h2 >> 13) * 3266489909 % 4294967296 AS h3,
           xor(h3, h3 >> 16) AS h4
    FROM mixed
)
SELECT id, least(h4, 4294967296 - h4)::BIGINT AS h FROM finished
