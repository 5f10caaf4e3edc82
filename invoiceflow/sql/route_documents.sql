-- Source system per id with location code AA.
with ids as (
    select doc_id, 'backoffice' as source from bo_headers
    union all select doc_id, 'pos' from pos_register),
g as (
    select doc_id, bool_or(source = 'backoffice') as in_bo, bool_or(source = 'pos') as in_pos
    from ids group by doc_id)
select doc_id,
       case when doc_id >= 100000000000000 then 'backoffice' else 'pos' end as routed_source,
       case when doc_id >= 100000000000000 then in_bo else in_pos end as found
from g
