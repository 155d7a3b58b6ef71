-- The 20 highest-scoring documents for each benchmark item, for DuckDB over documents and benchmark.
with doc_terms as (
    select doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) as term
    from documents
),
item_terms as (
    select item_id, term, count(*) as repeats
    from (
        select item_id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) as term
        from benchmark
    )
    group by item_id, term
),
frequencies as (select doc_id, term, count(*) as tf from doc_terms group by doc_id, term),
lengths as (select doc_id, count(*) as n from doc_terms group by doc_id),
corpus as (select count(*) as n_docs, sum(n)::bigint as n_terms from lengths),
measures as (select doc_id, 75 + (25 * n * n_docs) // n_terms as m from lengths, corpus),
weights as (
    select term, floor(1000 * ln((2 * n_docs + 2)::double / (2 * count(*) + 1)))::bigint as w
    from frequencies, corpus group by term, n_docs
),
scores as (
    select item_id, doc_id, sum(repeats * w * ((1000000000 * tf) // (1000 * tf + 12 * m)))::bigint as score
    from item_terms join frequencies using (term) join weights using (term) join measures using (doc_id)
    group by item_id, doc_id
)
select item_id, row_number() over (partition by item_id order by score desc, doc_id)::int as rank, doc_id, score
from scores where score > 0
qualify rank <= 20
