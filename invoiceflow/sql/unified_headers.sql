-- Both sources in one header shape with typed times.
select doc_id, 'backoffice' as source, till_id, doc_type = 'correction' as is_correction, doc_number,
       issued_at, sold_at, due_at, payment_form_id, description, nullif(corrects_id, 0) as corrects_ref, total,
       buyer_tax_id, buyer_id, case when trim(coalesce(recipient_id, '')) <> '' then recipient_id end as recipient_id,
       is_net, is_simplified, is_advance, is_margin
from bo_headers
union all
select doc_id, 'pos', till_id, type_code is distinct from 'F', doc_number,
       try_strptime(issued_text, '%Y-%m-%d %H:%M:%S.%g'), try_strptime(sold_text, '%Y-%m-%d %H:%M:%S.%g'),
       try_strptime(due_text, '%Y-%m-%d %H:%M:%S.%g'), payment_form_id, comment, nullif(corrects_link_no, 0), total,
       buyer_tax_id, buyer_id, case when trim(coalesce(recipient_id, '')) <> '' then recipient_id end,
       false, coalesce(buyer_id = '' and recipient_id = '', false), false, false
from pos_register
