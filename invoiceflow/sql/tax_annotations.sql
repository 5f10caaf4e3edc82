-- Fixed tax annotation flags per document and version, cash accounting off.
with d as (
    select doc_id, 'backoffice' as source, coalesce(is_margin, false) as margin from bo_headers
    union all select doc_id, 'pos', false from pos_register)
select doc_id, source, v.version, 2 as p_16, 2 as p_17, 2 as p_18, 2 as p_18a,
       case when v.version = 1 then 2 end as p_19, case when v.version = 2 then 1 end as p_19n,
       case when v.version = 1 then 2 end as p_22, case when v.version = 2 then 1 end as p_22n,
       2 as p_23,
       case when v.version = 1 then (case when margin then 1 else 2 end) when margin then 1 end as p_pmarzy,
       case when v.version = 2 and not margin then 1 end as p_pmarzyn
from d cross join (values (1), (2)) v(version)
