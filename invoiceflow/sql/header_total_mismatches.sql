-- Documents whose header total differs from the gross sum of their own lines.
with docs as (
    select doc_id, 'backoffice' as source, total from bo_headers
    union all select doc_id, 'pos', total from pos_register),
s as (
    select d.doc_id, d.source, d.total, sum(l.gross)::decimal(19,2) as lines_gross
    from docs d join doc_lines l on l.doc_id = d.doc_id and l.source = d.source
    group by d.doc_id, d.source, d.total)
select doc_id, source, total, lines_gross, (total - lines_gross)::decimal(19,2) as difference
from s where total <> lines_gross
