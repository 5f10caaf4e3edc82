-- Original of every back-office correction, one hop by id.
select c.doc_id, o.doc_id as original_id, rtrim(o.doc_number) as original_number,
       o.issued_at as original_issued_at,
       case when trim(coalesce(o.registry_number, '')) <> '' then o.registry_number end as original_registry_number
from bo_headers c join bo_headers o on o.doc_id = c.corrects_id
where c.doc_type = 'correction' and c.corrects_id <> 0
