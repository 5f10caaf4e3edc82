-- Order section lines of advance invoices and corrections of advances.
with targets as (
    select doc_id from bo_headers where is_advance = true
    union
    select c.doc_id from bo_headers c join bo_headers o on o.doc_id = c.corrects_id
    where c.doc_type = 'correction' and c.corrects_id <> 0 and o.is_advance = true),
own as (select l.* from doc_lines l where l.source = 'backoffice' and l.doc_id in (select doc_id from targets))
select doc_id, line_no, name, unit, abs(quantity) as quantity, net_price, net, vat,
       case when vat_rate = -1 then 'zw' else trunc(vat_rate)::bigint::varchar end as p_12,
       (sum(gross) over (partition by doc_id))::decimal(19,2) as order_value,
       (count(*) over (partition by doc_id))::bigint as line_count
from own
