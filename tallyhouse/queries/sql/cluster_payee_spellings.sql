WITH RECURSIVE notes AS (
    SELECT book_id, note, count(*) AS uses,
           regexp_replace({folded_note}, ' #[0-9]+$', '') AS form
    FROM postings
    GROUP BY book_id, note
    HAVING form <> ''
), forms AS (
    SELECT DISTINCT book_id, form FROM notes
), holes AS (
    -- The text on both sides of each character, and of each place between two.
    SELECT book_id, form, (form[:place], form[place + width + 1:]) AS around
    FROM (SELECT *, unnest(range(length(form) + 1)) AS place FROM forms WHERE length(form) >= 6),
        (VALUES (0), (1)) AS widths(width)
), links AS (
    SELECT DISTINCT book_id, one.form, other.form AS neighbour FROM holes AS one
    JOIN holes AS other USING (book_id, around)
), reach AS (
    SELECT book_id, form, form AS reached FROM forms
    UNION
    SELECT reach.book_id, reach.form, neighbour FROM reach
    JOIN links ON links.book_id = reach.book_id AND links.form = reached
)
SELECT book_id, note, first(note ORDER BY uses DESC, note) OVER members AS payee, count(*) OVER members AS spellings,
       (sum(uses) OVER members)::BIGINT AS group_postings
FROM notes JOIN (SELECT book_id, form, min(reached) AS head FROM reach GROUP BY ALL) USING (book_id, form)
WINDOW members AS (PARTITION BY book_id, head)
