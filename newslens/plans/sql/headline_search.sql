WITH headings AS (
    SELECT DISTINCT heading, regexp_extract_all(lower(heading), '[\p{L}\p{M}\p{N}]+') AS terms
    FROM labelled
    WHERE heading IS NOT NULL
), postings AS (
    SELECT heading, term, size, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df
    FROM (SELECT heading, len(terms) / (SELECT avg(len(terms)) FROM headings) AS size, unnest(terms) AS term
          FROM headings)
    GROUP BY heading, term, size
), scores AS (
    SELECT query, heading,
           sum(ln(1 + ((SELECT count(*) FROM headings) - df + 0.5) / (df + 0.5))
               * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * size))) AS score
    FROM (
        SELECT query, unnest(string_split(query, ' ')) AS term
        FROM (VALUES ('budget plan'), ('vaccine study'), ('playoff deal')) AS saved (query)
    )
    JOIN postings USING (term)
    GROUP BY query, heading
)
SELECT query, (row_number() OVER (PARTITION BY query ORDER BY score DESC, heading))::INT AS rank, heading, score
FROM scores
QUALIFY rank <= 20
