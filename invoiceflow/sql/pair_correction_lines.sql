-- Back-office correction lines as before/after pairs, with zero before-lines for new items.
with own as (
    select l.* from doc_lines l
    where l.source = 'backoffice' and l.doc_id in (select doc_id from bo_headers where doc_type = 'correction')),
tagged as (
    select doc_id, position, line_no as origin_line_no, product_id, name, unit, quantity, net, gross, vat,
           case when quantity < 0 then 'before' else 'after' end as role from own),
added as (
    select doc_id, position, null::int as origin_line_no, product_id, name, unit, 0::decimal(19,5) as quantity,
           0::decimal(19,2) as net, 0::decimal(19,2) as gross, 0::decimal(19,2) as vat, 'before' as role
    from (select *, row_number() over (partition by doc_id, position order by origin_line_no) as rn,
                 bool_or(role = 'before') over (partition by doc_id, position) as has_before
          from tagged) where rn = 1 and not has_before),
u as (select * from tagged union all select * from added)
select doc_id,
       row_number() over (partition by doc_id order by position, role = 'after', origin_line_no nulls first)::int as line_no,
       position, role, origin_line_no, product_id, name, unit, quantity, net, gross, vat
from u
