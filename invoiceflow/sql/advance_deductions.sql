-- Deductions of settled advances with their reasons and the total per settling document.
with l as (
    select h.doc_id, h.a.advance_id as advance_id
    from (select doc_id, unnest(advances) as a from bo_headers) h
    where h.a.advance_id in (select doc_id from bo_headers)
    group by h.doc_id, h.a.advance_id),
d as (
    select l.doc_id, l.advance_id, b.total as amount,
           'Numer faktury zaliczkowej ' || rtrim(b.doc_number) || ', Data wystawienia: ' || strftime(b.sold_at, '%Y-%m-%d') as reason
    from l join bo_headers b on b.doc_id = l.advance_id)
select doc_id, advance_id, amount, reason, (sum(amount) over (partition by doc_id))::decimal(19,2) as deductions_total
from d
