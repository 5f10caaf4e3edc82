-- Payment method codes per document and version.
with d as (
    select doc_id, payment_form_id as f from bo_headers
    union all select doc_id, payment_form_id from pos_register),
j as (select d.doc_id, d.f, p.kind, p.name from d left join payment_forms p on p.payment_form_id = d.f)
select doc_id, 1 as version,
       case when f = 1 then 1 when f = 2 or kind = 2 then 6 when f = 3 then 2 else 1 end as method,
       null::int as other_flag, null::varchar as other_name
from j
union all
select doc_id, 2,
       case when f = 1 then 1 when f = 2 then 6 when f = 3 then 2 end,
       case when f is not null and f not in (1, 2, 3) then 1 end,
       case when f is not null and f not in (1, 2, 3) then name end
from j
