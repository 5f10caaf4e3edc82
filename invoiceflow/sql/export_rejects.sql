-- Documents the export cannot produce: no live company for the till, else no own lines.
with sellers as (
    select distinct t.till_id
    from (select unnest(till_ids) as till_id from companies where not is_deleted) t),
docs as (
    select doc_id, 'backoffice' as source, till_id from bo_headers
    union all select doc_id, 'pos', till_id from pos_register),
has_lines as (select distinct doc_id, source from doc_lines)
select d.doc_id, d.source,
       case when s.till_id is null then 'no_seller' else 'no_lines' end as reason
from docs d
left join sellers s on s.till_id = d.till_id
left join has_lines h on h.doc_id = d.doc_id and h.source = d.source
where s.till_id is null or h.doc_id is null
