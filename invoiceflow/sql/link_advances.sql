-- Headers of the existing advances each document settles.
with l as (
    select h.doc_id, h.a.advance_id as advance_id, min(h.a.description) as description
    from (select doc_id, unnest(advances) as a from bo_headers) h
    where h.a.advance_id is not null
    group by h.doc_id, h.a.advance_id)
select l.doc_id, l.advance_id, l.description, rtrim(a.doc_number) as advance_number, a.sold_at as advance_sold_at,
       a.total as advance_total,
       case when trim(coalesce(a.registry_number, '')) <> '' then a.registry_number end as advance_registry_number
from l join bo_headers a on a.doc_id = l.advance_id
